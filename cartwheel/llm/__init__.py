"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a query function that
applies it to a folder of tables. Intermediate tables go to the shared folder that
``spark.checkpoint.dir`` names, so a lost executor never costs more than its own tasks.
"""
