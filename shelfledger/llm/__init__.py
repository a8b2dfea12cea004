"""Text corpus preparation for language model training: filtering, deduplication, scanning and tokenization.

Nothing else in the library depends on this package.
"""

from shelfledger.models.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
