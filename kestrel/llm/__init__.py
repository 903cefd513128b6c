"""Operators that prepare text for language-model training: filtering, de-duplication, extraction, packing."""
