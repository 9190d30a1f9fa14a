"""Jobs that turn a crawl into language-model training data.

Page text extraction, licence scanning, source mixing, WARC archives, near-duplicate
removal for texts and vectors, chat formatting, benchmark decontamination, toxicity
scoring and token files. Each operator takes and returns DataFrames; ``jobs`` applies them
to a dataset folder.
"""
