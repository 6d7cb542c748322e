"""Jobs that turn a raw text corpus into training data for language models.

Each module defines operators, which take and return DataFrames, followed by the predefined jobs that run them on a
dataset directory. Nothing else in the library depends on this subpackage.
"""
