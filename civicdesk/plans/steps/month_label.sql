SELECT unique_key, month FROM requests
