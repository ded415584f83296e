"""Readers and writers: delimited and fixed-width text, yearly file sets, JDBC, SQL views."""
