"""Headline-only reports covering text, sentiment scores, words, outlets and stories."""
