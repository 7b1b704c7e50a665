"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator: main-text extraction, importance resampling, curriculum
mixing, quality rules, personal-data and secret detection, token records, near-duplicate
join, language-model scoring and benchmark decontamination. ``queries`` applies them to
the tables of a folder.
"""
