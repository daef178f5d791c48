"""Operators that turn raw crawled text into training data.

Each module holds one operator as a function over DataFrames plus the thin
query that applies it to a folder of tables: exact and near-duplicate removal,
benchmark decontamination, quality and language-model scores, tokenization,
URL filtering, main-text extraction and sharding.  Nothing else in the
library depends on this package.
"""
