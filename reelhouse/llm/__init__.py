"""Operations on text corpora for language-model training data: web archives, sharding,
URL filtering, language labels, de-duplication, benchmark decontamination, tokenisation,
chat formatting and vector search. Each module is one operator on DataFrames;
``reelhouse.llm.jobs`` applies them to the tables of a folder."""
