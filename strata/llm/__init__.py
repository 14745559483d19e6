"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface and the job that
applies it to the tables of a folder: token files, licence scans, similarity
joins, secret scans, vector search, sequence packing, chat repair, language
identification, token counts, benchmark decontamination, fingerprints, hard
negatives and whitening.
"""
