"""Operators that turn a raw text corpus into training data for language models.

    quality           score and filter with a hashed n-gram classifier
    language          identify the language using prediction by partial matching (PPM)
    licenses          detect licence notices by their rarest words
    extraction        extract the main text from web pages with a recurrent sequence labeller
    exact_dedup       map exact duplicates to one canonical document using Patricia tries
    jaccard           link near-duplicates with an exact similarity join on shingles
    sentence_dedup    remove previously seen spans of sentences
    decontamination   detect benchmark items using SimHash over item-sized windows
    lm_scoring        compute the likelihood of each text over a subword lattice
    packing           pack training sequences using best-two-fit bin packing

Each operator takes DataFrames and returns a DataFrame. `queries` runs them on a folder of tables,
and `documents` defines their shared handling of edge-case rows. Spark handles partitioning,
shuffles and joins. Within a task, NumPy processes text in batches of about one megabyte.
"""
