"""Jobs for savings and term contracts.

A contract is active from its start date (inclusive) to its maturity date (exclusive). A contract
with a null start or maturity date is never active.
"""
