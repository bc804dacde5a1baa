"""Build prompts for an external text generation model and parse its responses into clean records."""
