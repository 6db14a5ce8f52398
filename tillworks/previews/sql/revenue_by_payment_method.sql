SELECT payment_method, round(sum(amount), 2)::DOUBLE AS revenue FROM ${exact_lines} GROUP BY payment_method
