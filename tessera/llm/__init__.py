"""Training-data preparation on Spark: extraction, scoring, deduplication, decontamination,
formatting, token counting, packing and sharding of text corpora.

Every operator takes and returns DataFrames; ``queries`` applies them to a folder of tables.
"""
