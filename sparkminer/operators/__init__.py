"""DataFrame -> DataFrame operators. They create no session and hard-code no path."""
