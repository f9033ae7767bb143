"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* each input row produces one output row, so duplicate rows are preserved and get the same result;
* a null ``doc_id`` is kept, and sorts last when ids are used to break ties;
* other columns pass through, unless overwritten by an output column of the same name;
* empty input produces empty output.

Nothing else in the library depends on this package.
"""
