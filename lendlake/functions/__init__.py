"""Column expressions shared by the reports and jobs. All of them run inside the JVM."""
