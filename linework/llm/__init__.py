"""Jobs that prepare text corpora for training language models.

Each module holds one operator with its own docstring; :mod:`linework.llm.queries` applies them to the
``documents``, ``pages``, ``benchmark`` and ``embeddings`` tables.  Nothing else in the package imports
this subpackage.
"""
