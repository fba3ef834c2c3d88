"""quotehouse: a Spark-native warehouse for daily crypto-asset market snapshots.

Landed market-list rows and detail documents are validated under a frozen type
contract, merged idempotently into a date-partitioned raw table, staged into a
daily fact and a type-2 asset history, and analysed with DataFrame jobs.
"""

__version__ = "0.1.0"
