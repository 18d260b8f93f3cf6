"""Plan and send requests to the weather service, and audit the fetch results."""
