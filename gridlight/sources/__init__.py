"""Readers that turn input folders and decoded input tables into DataFrames."""
