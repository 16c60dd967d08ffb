SELECT unnest([1, 2, 3, 4, 5]) AS position,
       unnest(['Suppliers', 'Parts', 'Stock value', 'Delivered on time', 'Out of stock']) AS caption,
       unnest([format('{:,}', supplier_count),
               format('{:,}', part_count),
               format('€{:,}', round(inventory_value)::HUGEINT),
               coalesce(on_time_rate, 0.0) || '%',
               format('{:,}', current_stockout_parts)]) AS figure
FROM (${executive_kpis})
