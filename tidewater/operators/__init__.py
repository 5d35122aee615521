"""Relational building blocks shared by the pipelines.

Operators that group by an entity over time (sessions, trailing frames,
as-of and interval joins) split each entity's timeline into fixed chunks, so
that one very active key is spread over many tasks instead of landing in one.
"""
