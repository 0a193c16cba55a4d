"""Operators that turn crawled text into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. These rules apply unless an operator documents otherwise:

* Null text is treated as an empty string. Texts are never truncated.
* Each input row produces one output row, so duplicate rows get identical results and empty input gives empty output.
* A null ``doc_id`` is preserved like any other value.
* Other columns pass through unchanged. An input column with the same name as a result column is overwritten.

Nothing else in the library depends on this package.
"""

from curbsight.session import register_pickle_by_value

register_pickle_by_value(__name__)
