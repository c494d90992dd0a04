"""Reports, audits and analyses of the expense model."""
