"""Operators and jobs that prepare text corpora for language-model training."""
