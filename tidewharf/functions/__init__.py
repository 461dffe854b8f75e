"""Column expressions shared by the jobs. All of them are evaluated in the JVM."""
