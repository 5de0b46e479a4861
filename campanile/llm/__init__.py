"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface over DataFrames and a small
``run_*`` function that applies it to a folder of tables. Texts are hashed in numpy inside
Arrow batches; Spark partitions the rows and shuffles what has to meet.
"""
