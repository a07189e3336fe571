"""Text corpus preprocessing for language model training.

Operators read ``doc_id`` and ``text`` (or ``vec_id`` and ``embedding``) and return narrow tables
keyed by that id, which avoids name collisions with other input columns. All operators treat null
text as empty, drop rows with a null id, never truncate input text, and return an empty result for
empty input. Each operator documents how it handles ties and duplicate rows.
"""
