"""Library tests. All records built by the tests are synthetic."""
