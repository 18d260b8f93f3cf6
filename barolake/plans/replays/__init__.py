"""Build streaming output tables by replaying stored tables through the streaming queries."""
