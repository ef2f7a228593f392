"""Operators that prepare text corpora for language-model training: extraction, filtering, near-duplicate
and repeated-passage removal, decontamination, mixing and token output."""
