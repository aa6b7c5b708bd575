"""Text preprocessing for language-model training: filtering, deduplication, tokenisation, packing and search.

Nothing else in the library depends on this package. Operators that add columns overwrite input columns of the
same name and preserve the rest. Operators that return their own schema ignore unused input columns.
"""
