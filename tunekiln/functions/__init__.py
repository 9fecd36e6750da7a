"""Column expressions shared by the operators: chat templates, tokenizers,
label masks and numerically safe loss terms. All are built-in Spark SQL
functions, so they run inside whole-stage code generation."""
