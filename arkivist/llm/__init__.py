"""Operators for preparing language-model training data: filtering, de-duplication,
masking, mixing, packing, search and scoring over tables of documents and vectors."""
