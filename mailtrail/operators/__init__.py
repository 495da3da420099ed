"""DataFrame -> DataFrame steps of the contact-extraction workload."""
