"""Operations on text corpora for training language models.

Cleaning, deduplication, mixing, sharding, tokenizing, language identification,
language modelling, chat formatting and exact vector search. Every operator takes a
DataFrame and returns one; ``tally.llm.queries`` applies them to the tables of a folder.
"""
