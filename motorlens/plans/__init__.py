"""Dashboard reports composed from the generic operators.

Every report takes the selected sales rows (or the loaded tables) and returns a DataFrame;
``motorlens.jobs`` binds them to a dataset folder.
"""
