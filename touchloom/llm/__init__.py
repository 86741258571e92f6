"""Text corpus preparation for language model training.

The operators take and return DataFrames. Documents have the columns ``doc_id`` (an integer) and
``text``; embeddings have ``vec_id`` and ``embedding``. Nothing else in the library depends on this
package. Its README lists the operators.
"""
