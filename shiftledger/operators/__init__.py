"""DataFrame -> DataFrame operators of the payroll domain."""
