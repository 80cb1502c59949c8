"""Parse finance worksheets into typed tables: profitability, exchange rates and subscriptions.

Each `*_rows` function returns accepted and rejected rows together; rejected rows have a non-null `reason`.
"""
