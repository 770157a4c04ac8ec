SELECT unique_key, round_even(elapsed * 100, 0) / 100 AS days FROM requests
