"""Access control: role-based row filters and table privilege auditing."""
