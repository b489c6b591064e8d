"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies them to
a folder of tables. All of them accept any extra columns, treat a null text as an empty
one, and keep their state under the folder named in ``spark.checkpoint.dir``.
"""
