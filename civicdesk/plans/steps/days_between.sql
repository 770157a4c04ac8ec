SELECT unique_key, elapsed AS days FROM requests
