"""Text corpus preparation for language model training.

| Module | What it does |
| --- | --- |
| ``language`` | Detects each text's language with naive Bayes over hashed character n-grams |
| ``url_lists`` | Checks each capture against the blocklists and allowlists in effect at fetch time |
| ``exact_copies`` | Finds exact duplicates in a stream, with disk-backed state and byte-level match verification |
| ``near_copies`` | Joins near-duplicate texts by the Jaccard similarity of their word shingles |
| ``repeated_words`` | Removes duplicate passages, detected using fixed-size word blocks |
| ``repeated_bytes`` | Removes duplicate byte strings, detected using a Burrows-Wheeler transform |
| ``mixing`` | Upsamples and shuffles documents so that sources reach target weights |
| ``tokens``, ``packing`` | Tokenize documents and pack them into training sequences |
| ``neighbours`` | Runs nearest-neighbour search over embeddings |
| ``warc`` | Writes and reads web archives as seekable Zstandard bundles |

Operators take and return DataFrames; ``queries`` applies each to the tables of an extract. Nothing else in the
library depends on this package.
"""
