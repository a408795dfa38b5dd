"""Operators that turn raw web text into language-model training data.

Each module holds one operator over tables of documents, pages or
conversations; ``jobs`` has one ``(spark, path)`` entry point per operator.
Nothing outside this package imports it.
"""
