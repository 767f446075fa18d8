"""Jobs for payment accounts: point-in-time balances, balance history and ledger activity."""
