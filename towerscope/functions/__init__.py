"""Column-level rules.  Every function returns a Spark Column, so rules stay
inside whole-stage code generation and run unchanged on batch and stream input."""
