"""Preparing text for language-model training: archives, filters, de-duplication, mixing and packing.

Every operator takes and returns DataFrames and works on whole texts. Each
module also has the job that applies its operator to a folder of tables.
"""
