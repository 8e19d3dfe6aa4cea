"""DataFrame operators that tolerate data skew, where one key or group holds a large share of the rows."""
