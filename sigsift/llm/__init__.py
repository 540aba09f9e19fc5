"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with a general interface over any DataFrame of texts,
and the job that applies it to the ``documents`` table of a data folder. Nothing else
in the library depends on this subpackage.

All operators share these rules: a NULL text counts as an empty one, texts are always
processed whole, and extra columns of the input never clash with those an operator adds.
"""
