"""Shared metadata for the two text corpora, so that the same job can process either."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Corpus:
    """A text corpus, with its source table and the column name for each standard field."""

    name: str
    table: str
    noun: str
    id: str
    date: str
    theme: str
    text: str


FEEDBACK = Corpus(
    name="FEEDBACK",
    table="merchant_feedback",
    noun="feedback",
    id="feedback_id",
    date="feedback_date",
    theme="feedback_theme",
    text="feedback_text",
)
CASES = Corpus(
    name="CASES",
    table="support_cases",
    noun="case",
    id="case_id",
    date="opened_date",
    theme="case_theme",
    text="case_text",
)
CORPORA = (FEEDBACK, CASES)
