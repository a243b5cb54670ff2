"""Jobs that compare the raw spot, futures and option prices with each other."""
