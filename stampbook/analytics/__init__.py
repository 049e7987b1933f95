"""Reports that analysts run on demand.

*Transactions* are the raw source rows, including duplicates and corrections. *Purchases* are transactions
deduplicated to their latest version.
"""
