"""Operators that prepare text for training language models: filtering, deduplication,
decontamination, extraction, formatting and tokenising."""
