"""Business reports built on the star schema.

Every report takes a ``folder``, which is either a published warehouse or a folder of raw extracts.
Monetary amounts are summed as exact decimals and never converted between currencies.
"""
