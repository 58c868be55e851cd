"""Operators that prepare text corpora for language-model training.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- each text is processed in full, so memory usage scales with the longest one;
- an output column overwrites an input column of the same name, and unrelated input columns never
  affect the result, regardless of their names;
- an empty input produces an empty result with the usual schema.
"""
