SELECT * FROM customer_base WHERE (billing_type, service_type) IS NOT DISTINCT FROM ('POSTPAID', 'BROADBAND')
