"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

The rest of the library does not depend on this package.

All operators follow the same contract. They return one row per input row, including duplicates, with the
input columns plus their output columns; an output column replaces an input column of the same name. Ids
may be null or duplicated. Empty input produces an empty result with the same output schema.
"""
