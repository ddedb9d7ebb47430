"""Column expressions shared by the jobs.  All but the NFC step of tag
cleaning are built-in Spark SQL functions, so they stay in generated code."""
