"""Jobs for currency breakdowns and for revaluing deposits at dated exchange rates."""
