"""Operators that prepare text corpora for training language models. See README.md in this folder.

Operators take ``docs``, a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Other columns may have any name.
"""

from zonetally.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
