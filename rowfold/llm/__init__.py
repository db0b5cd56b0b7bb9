"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

Operators read the ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where documented. Unless stated
otherwise, other columns are ignored regardless of name, null text is treated as empty, each input row produces
one output row even if its ID is null or duplicated, and empty input produces empty output.
"""
