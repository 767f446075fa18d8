"""The customer deposit report: VND amounts at an opening and a closing date, in four sections.

I.   Demand deposits, in VND and in foreign currency.
II.  Savings and term contracts, in VND and in foreign currency.
III. Term contracts and demand deposits of organisations, by enterprise type.
IV.  Savings contracts and demand deposits of individuals.
"""
