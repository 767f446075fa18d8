"""Jobs for depositors: customer records, deposit totals and linked customer groups."""
