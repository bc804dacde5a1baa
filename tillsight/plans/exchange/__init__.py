"""CSV import and export of the text corpora for exchange with other systems."""
