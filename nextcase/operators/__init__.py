"""DataFrame-to-DataFrame building blocks.

Operators use the column names ``store``, ``product``, ``quantity``, ``rating`` and ``features``. Most take
``by``, the columns that split the data into independent groups, normally ``("market",)``.
"""
