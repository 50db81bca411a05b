"""Brute-force Python reference implementations of jobs that SQL can't express. They share no Python code with the library."""


def expected_rows(function):
    """Mark a function as computing, from the input tables, the expected rows for the job of the same name."""
    function.gives_expected_rows = True
    return function
